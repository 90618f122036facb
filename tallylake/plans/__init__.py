"""Multi-step pipelines that write to the lake: full build, refresh and daily run."""
