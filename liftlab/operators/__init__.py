"""DataFrame -> DataFrame operators. They build lazy plans and run no action."""
