"""Source file readers, table and folder storage, and exports."""
