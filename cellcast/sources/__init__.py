"""Reading observation tables and landed CSV files; writing prediction files."""
