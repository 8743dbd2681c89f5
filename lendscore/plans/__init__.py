"""Multi-step jobs: scoring runs, the extract-to-scores chain, upserts."""
