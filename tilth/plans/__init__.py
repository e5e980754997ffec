"""The jobs: each returns a lazy DataFrame, and its ``*_job`` form runs the
job's steps (write, publish) against a folder of delivered tables."""
