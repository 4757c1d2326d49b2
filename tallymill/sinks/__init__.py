"""Output sinks: sharded text files, per-key files and custom sinks."""
