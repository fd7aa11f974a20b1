"""Reference implementations of the jobs in DuckDB SQL, written for clarity rather than for scale.

Each file is named after the result it computes and may reference input tables and other files by
name. The tests compare each job's output against its reference query, where one exists.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def statements() -> dict[str, str]:
    """Map each query name to self-contained SQL, with its dependencies prepended as CTEs."""
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        deps = sorted(
            queries.keys() & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[name])
        )
        return {name: deps} | {
            key: value
            for dep in deps
            for key, value in build_dependency_graph(dep).items()
        }

    def build_query(name: str) -> str:
        cte_names = TopologicalSorter(build_dependency_graph(name)).static_order()
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{queries[cte]})" for cte in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sorted(queries)}
