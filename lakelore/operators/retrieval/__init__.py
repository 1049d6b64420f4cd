"""Document chunking, embedding and nearest-neighbor search."""
