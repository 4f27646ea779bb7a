"""The jobs: each composes operators into one lazy plan over source tables."""
