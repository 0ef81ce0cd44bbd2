"""Column expressions. Functions that return ``str`` build composable SQL fragments."""
