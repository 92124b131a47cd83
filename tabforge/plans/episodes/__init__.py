"""Podcast episodes: per-podcast statistics, preprocessing and listening time prediction."""
