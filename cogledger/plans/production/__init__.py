"""Production, consumption, kill and build metrics per force."""
