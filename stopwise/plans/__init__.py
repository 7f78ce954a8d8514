"""Multi-stage pipelines: stage dependencies, persisted outputs and reuse on restart."""
