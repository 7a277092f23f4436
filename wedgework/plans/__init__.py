"""Query plan patterns for running reliably at scale: checkpointing, salted joins, tiling, chunking and top-N ranking."""
