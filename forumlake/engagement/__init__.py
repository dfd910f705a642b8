"""Engagement analytics for posts, tags and posting patterns."""
