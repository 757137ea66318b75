"""Structured Streaming jobs that keep results current as feeds arrive.

Every job reads its source as a file stream, keeps its progress and
aggregation state in a checkpoint under the shared checkpoint folder, and
publishes results per micro-batch in new folders keyed by the batch id, so
a batch replayed after a crash supersedes its earlier attempt instead of
adding to it, and nothing written before is overwritten or removed.  Each job function runs the stream until all available input is
processed (``availableNow``) and returns the published result; calling it
again with the same ``out_dir`` resumes from the checkpoint.
"""
