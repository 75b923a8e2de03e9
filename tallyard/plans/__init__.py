"""Declarative jobs: star reports, profiling, data checks, the star and the warehouse."""
