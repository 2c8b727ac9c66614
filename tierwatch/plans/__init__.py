"""Jobs that compose sources, operators and sinks. Each is safe to rerun after an interruption."""
