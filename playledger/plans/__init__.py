"""The report stages and the jobs built from them, each runnable over an input folder."""
