"""Column expressions shared by the operators. None of them runs Python on executors."""
