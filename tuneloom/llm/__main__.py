from tuneloom.cli import build_parser, main
from tuneloom.llm import commands

if __name__ == "__main__":
    main(
        parser=build_parser(
            "tuneloom.llm",
            "Turn a text corpus into pretraining data on Spark.",
            commands,
        )
    )
