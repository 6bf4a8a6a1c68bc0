"""Plan helpers: checkpoint chains and running results split into time blocks."""
