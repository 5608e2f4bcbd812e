"""Structured Streaming jobs over a folder that receives feed files.

Every job reads the folder as a file stream with the declared feed schema,
keeps its state in a checkpoint under its output folder, and writes through
an exactly-once sink (file sink, or ``foreachBatch`` writes keyed by epoch
so a replayed epoch replaces its own output).  Running a job again with the
same output folder resumes from the checkpoint without emitting a record
twice.
"""
