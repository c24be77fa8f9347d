"""License notice detection using ordered signature rules."""
