"""Jobs: each reads the input tables under a root folder and returns (or writes) a report."""
