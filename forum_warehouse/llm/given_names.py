"""Common given names by gender and script."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that are also everyday words or places (Mark, Rose, Victoria) are left out.
COMMON_NAMES = {
    ("female", "latin"): """
        Abigail Adriana Agnes Agnieszka Aisha Alejandra Alice Alicia Alison Amanda Amelia Amy Ana Andrea Angela Anita Anja Anke
        Ann Anna Anne Annette Antonia Ashley Astrid Audrey Barbara Beatriz Birgit Brenda Brigitte Camille Carla Carmen Carol
        Caroline Catherine Cecilia Chantal Charlotte Chloe Christina Christine Claire Claudia Cristina Cynthia Daniela Danielle
        Deborah Denise Diana Donna Dorothy Eleanor Elena Elisabeth Elizabeth Ella Emily Emma Erika Esther Eva Evelyn Fatima
        Fernanda Fiona Francesca Frida Gabriela Giulia Gloria Hannah Heather Heidi Heike Helen Helena Ingrid Irene Isabel Isabella
        Jacqueline Janet Janice Jennifer Jessica Joanna Johanna Joyce Juana Judith Julia Julie Karen Karin Katarzyna Katharina
        Katherine Kathleen Katja Kimberly Laura Lea Lena Linda Lisa Lucia Luisa Magdalena Margaret Maria María Marie Marta Martha
        Martina Megan Melissa Mia Michelle Monica Monika Monique Nancy Natalie Nathalie Nicole Nina Nora Olga Olivia Pamela
        Patricia Paula Petra Pilar Priya Rachel Raquel Rebecca Renate Rosa Ruth Sabine Samantha Sandra Sara Sarah Sharon Silvia
        Simone Sofia Sofía Sophia Sophie Stephanie Susan Susanne Sylvie Teresa Theresa Ursula Valentina Valerie Vanessa Veronica
        Virginie Wendy Yolanda Yvonne Zoe""",
    ("male", "latin"): """
        Aaron Adam Adrian Ahmed Alan Albert Alberto Alejandro Alessandro Alexander Alexandre Alfred Ali Andreas Andrew Andrzej
        Anthony Antoine Antonio Arthur Benjamin Bernard Bernd Brandon Brian Bruno Carlos Charles Christian Christoph Christopher
        Daniel David Dennis Diego Dieter Dirk Donald Douglas Edward Eduardo Emil Emmanuel Enrique Eric Erik Ethan Eugene Felipe
        Felix Fernando Francisco Frank François Franz Frédéric Gabriel Gary George Gerald Gerhard Giovanni Giuseppe Gregory Guido
        Gustavo Hans Harold Heinrich Helmut Henri Henry Horst Hugo Ian Ibrahim Ignacio Isaac Ivan Jacob Jacques Jaime James Jan
        Jason Javier Jean Jeffrey Jens Jeremy Jerry Jesús Joachim Joao Johann Johannes John Jonas Jonathan Jorge José Joseph Joshua
        Juan Julien Jürgen Karl Keith Kenneth Kevin Klaus Lars Laurent Lawrence Leon Liam Louis Luca Lucas Luis Lukas Manuel Marc
        Marco Marcos Mario Markus Martin Matteo Matthew Matthias Maurice Michael Michel Miguel Mohamed Mohammed Muhammad Nathan
        Nicholas Nicolas Noah Oliver Olivier Oscar Pablo Patrick Paul Pedro Peter Philip Philippe Pierre Piotr Rafael Rajesh Ralph
        Raymond Ricardo Richard Robert Roberto Roger Ronald Ryan Samuel Scott Sebastian Sergio Simon Stefan Stephen Steven Sven
        Thierry Thomas Timothy Tobias Tomasz Ulrich Uwe Vincent Walter Werner William Wolfgang Xavier Yusuf Zachary""",
    ("female", "cyrillic"): "Алина Анастасия Анна Валентина Галина Дарья Екатерина Елена Ирина Ксения Людмила Марина Мария Наталья Оксана Ольга Полина Светлана Татьяна Юлия",
    ("male", "cyrillic"): "Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Евгений Иван Игорь Константин Максим Михаил Николай Олег Павел Пётр Сергей Юрий",
    ("female", "greek"): "Αγγελική Αικατερίνη Άννα Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Ιωάννα Κατερίνα Μαρία Σοφία",
    ("male", "greek"): "Αθανάσιος Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Ιωάννης Κώστας Μιχάλης Νίκος Παναγιώτης",
}


def common_names(spark: SparkSession) -> DataFrame:
    """The built-in name table: ``name``, ``gender`` and ``script``."""
    lists = [
        F.struct(F.lit(gender).alias("gender"), F.lit(script).alias("script"), F.lit(" ".join(names.split())).alias("names"))
        for (gender, script), names in COMMON_NAMES.items()
    ]
    return spark.range(1).select(F.inline(F.array(*lists))).select(F.explode(F.split("names", " ")).alias("name"), "gender", "script")
