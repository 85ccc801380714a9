"""Panel stages, reports, the split and model jobs, composed from the operators."""
