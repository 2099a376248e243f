"""The jobs. Each takes a session and its input folder, writes its outputs and returns a table."""
