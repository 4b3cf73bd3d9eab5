"""Column expressions for time, text, JSON and network addresses. None of them triggers a shuffle."""
