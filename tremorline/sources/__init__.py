"""Data sources and sinks: the remote feed, landing directories, the bronze layer and stored tables."""
