"""Ready-made runs of every job and report, each a function of a session and a source that returns a DataFrame.

All take a folder of source tables. Those whose parameter is called `data_dir` run a job: they store its
tables in a fresh warehouse below the cluster's shared folder, and return what they read back. Those whose
parameter is called `source` are reports, and also take a loaded `Warehouse`, whose stored tables they then read.
"""
