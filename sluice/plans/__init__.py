"""Jobs: sources, decoding, stages and sinks composed over a data folder."""
