"""Multi-stage jobs that store their results: loading monthly files, storing
cleaned trips, replacing one file's rows, resumable loads and the whole run
from raw files to the report."""
