"""Jobs: each reads source tables from a folder and returns the DataFrame it computes or writes."""
