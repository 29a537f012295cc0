"""Job descriptions: named sources, ordered steps on named frames, any number of targets."""

from specrail.plans.job import load_spec, order_steps, run_job, validate_spec

__all__ = ["load_spec", "order_steps", "run_job", "validate_spec"]
