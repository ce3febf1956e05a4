"""Jobs that write tables and files. Each validates its input, verifies its output, and reports excluded records."""
