"""Statistical estimates, fitted models and graph metrics computed over full tables in Spark."""
