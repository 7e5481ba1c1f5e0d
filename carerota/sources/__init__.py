"""I/O for table directories, versioned outputs, scratch storage and SQL databases."""
