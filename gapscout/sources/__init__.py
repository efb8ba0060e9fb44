"""Reading and type casting of inputs: stored tables, landed API responses, CSV exports and CMS articles."""
