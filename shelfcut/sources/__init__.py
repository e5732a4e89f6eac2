"""Reading the input tables and writing exports."""
