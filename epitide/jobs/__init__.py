"""Jobs that read from a data directory and write to an output directory.

Each takes (spark, data_dir, output_dir) and returns a DataFrame describing its results. Without an
output directory, a job does a trial run in temporary storage that is removed on application exit.
"""
