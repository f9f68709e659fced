"""Bounded-size sketches and samples with documented error bounds."""
