"""DataFrame-to-DataFrame operators: preparation, grading, diagnosis, marts, SPC, model, checks, loading."""
