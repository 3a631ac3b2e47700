"""Trial runs: preview a job's effect on a warehouse by running it against a temporary fork.

Each trial takes `(spark, folder)`, where the folder holds the source sheets and stored tables, and returns
the job's output. A fork is a zero-copy clone that shares the stored files, and the folder is never modified.
"""
