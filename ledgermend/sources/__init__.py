"""Reading the stored tables and writing run outputs on any Hadoop file system."""
