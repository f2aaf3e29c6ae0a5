"""Named queries over a folder of tables, their reference SQL, and the end-to-end jobs."""
