"""Streaming and incremental maintenance: the validated load and the means, kept current
as readings arrive, restartable from their checkpoints without loss or double counting."""
