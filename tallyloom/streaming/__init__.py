"""Structured Streaming jobs.

Each `run_*` function processes the files that have arrived since its last run and reads back its output table;
its `Pace` can also keep it running continuously. Offsets and state are checkpointed under
`<output_dir>/_checkpoints`, so the next run, or a restart after a failure, resumes where it left off.

Jobs with time or session windows require files to arrive in the order of their rows' arrival times. Rows in a
delayed file whose window has already closed are dropped, logged and counted in `<output_dir>/late_rows`.
"""
