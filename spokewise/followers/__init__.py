"""Follower network analytics. An edge means "``src`` is followed by ``dst``"."""
