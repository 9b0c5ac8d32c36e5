"""Transform raw payloads and delivered files into typed rows, dimensions and the hourly population fact table."""
