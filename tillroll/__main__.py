"""``python -m tillroll <job> <landing>`` runs one ready-made job."""

from tillroll.cli import main

main()
