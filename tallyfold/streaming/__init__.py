"""Streaming jobs that incrementally update tables in `output_dir` as input files arrive.

By default, a job processes all available input and returns its main table. Rerunning it with the same
`output_dir` resumes from the checkpoint. Set `every`, such as "5 minutes", to keep running at that interval.
`files_per_batch` limits the micro-batch size. The `sql` module defines the expected final results.
"""
