"""Streaming jobs that incrementally update stored tables as deliveries of raw sales arrive.

No watermarks are used: late-arriving sales still count on their event date, and duplicates are detected however
late they arrive. Results do not depend on batch boundaries, batch order or restarts.
"""
