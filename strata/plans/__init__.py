"""Named jobs: each composes sources and operators into one analysis and
returns its result DataFrame; ``*_outputs`` variants also return the side
tables a job writes (split assignments, predictions, reports)."""
