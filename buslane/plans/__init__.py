"""Jobs over a folder of delivered tables: inputs, queries and the write jobs."""
