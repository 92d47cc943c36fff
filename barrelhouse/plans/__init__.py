"""Jobs that combine operators with lake reads and writes, ordered so they are safe to interrupt."""
