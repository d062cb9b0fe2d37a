"""Whole jobs: loads, run replays, daily refresh and the published view."""
