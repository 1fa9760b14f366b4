"""Production reports: output, losses, orders, workforce and telemetry."""
