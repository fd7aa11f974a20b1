"""End-to-end jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that save tables also take an ``output_dir``, and configurable jobs take ``settings``.
"""
