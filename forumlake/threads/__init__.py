"""Thread analytics: answers, votes, edits, closures and duplicate links."""
