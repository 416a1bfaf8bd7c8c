from pricebook.plans import hierarchy_model as HM


def test_group_model_beats_the_majority_group_on_held_out_rows(spark, sf001):
    labelled, blank = HM.training_rows(spark, sf001)
    accuracy, majority = HM.held_out_accuracy(labelled)
    assert accuracy > majority + 0.1
    assert accuracy > 0.6


def test_fill_covers_every_blank_row(spark, sf0001):
    labelled, blank = HM.training_rows(spark, sf0001)
    filled = HM.hierarchy_fill_model(spark, sf0001)
    assert filled.count() == blank.count()
    assert filled.filter("predicted_group is null or predicted_group = ''").count() == 0
