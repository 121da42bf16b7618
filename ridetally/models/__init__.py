"""Models trained on the trip export."""
