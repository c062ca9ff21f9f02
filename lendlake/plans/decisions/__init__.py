"""Credit decisions: their inputs, policy, caps and the hashed evidence kept for audit."""
