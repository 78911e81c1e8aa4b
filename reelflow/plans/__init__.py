"""The daily jobs and the reports, each a function of a session and folders."""
