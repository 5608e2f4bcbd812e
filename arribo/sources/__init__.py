"""Reading and writing the warehouse tables and their raw inputs."""
