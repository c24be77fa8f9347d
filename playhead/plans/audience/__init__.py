"""Jobs that report on audience reach, engagement and playback quality."""
