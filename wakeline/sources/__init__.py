"""Table readers, and parsers that convert the four source feeds into typed rows."""
