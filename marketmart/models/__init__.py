"""Price, sector and unemployment models, each trained on all eligible rows."""
