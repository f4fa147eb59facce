"""Writers for cleaned lines, counts and typed records."""
