"""DataFrame -> DataFrame operators. Generic ones take column names as parameters."""
